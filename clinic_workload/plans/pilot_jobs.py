"""How the ambient documentation pilot relates to clinician workload.

All jobs here look at a whole year of the hourly report's measures and
split roster providers into pilot users (any week with ambient use) and
everyone else. Models use Spark ML, so fitting is distributed as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinic_workload.functions.dates import sunday_weeks, week_start_sunday
from clinic_workload.operators import adoption
from clinic_workload.operators.roster import ACTIVE_ID, AFTER_HOURS_ID, SCHEDULED_ID
from clinic_workload.operators.segments import period_starts
from clinic_workload.plans.hourly import measure_rows
from clinic_workload.plans.workload import REPORT_AS_OF, REPORT_YEAR, Workload
from clinic_workload.plans.workload_jobs import TOTAL
from clinic_workload.sources.sinks import computed_once
from clinic_workload.sources.tables import InputTables

# First Sunday week of the pilot: weeks starting before it are "before".
PILOT_FIRST_WEEK = adoption.PILOT_START - dt.timedelta(days=adoption.PILOT_START.isoweekday() % 7)


class PilotYear:
    """Year-long weekly measures per roster provider with the pilot split."""

    def __init__(self, spark: SparkSession, source_dir: str, year: int = REPORT_YEAR,
                 as_of=REPORT_AS_OF):
        self.spark = spark
        self.tables = InputTables(spark, source_dir)
        self.year = year
        self.work = Workload.for_year(self.tables, year)
        self.roster = Workload.for_month(self.tables, as_of).roster
        self.weeks = sunday_weeks(dt.date(year, 1, 1), dt.date(year, 12, 31))

    def weekly_measure(self, measure_id: int, activity_type: str | None = None) -> DataFrame:
        """Active or after-hours minutes per provider and Sunday week."""
        rows = self.work.after_hours if measure_id == AFTER_HOURS_ID else self.work.active
        if activity_type is not None:
            rows = rows.filter(F.col("activity_type") == activity_type)
        return (rows.groupBy(F.col("activity_prov_id").alias("prov_id"),
                             week_start_sunday(F.col("activity_date")).alias("week_start"))
                .agg(F.sum("active_minutes").cast("double").alias("minutes")))

    def weekly_measures(self) -> DataFrame:
        """Scheduled, active and after-hours minutes per provider and Sunday
        week, all three from one pass over the inputs."""
        def total(measure_id: int):
            return F.sum(F.when(F.col("activity_id") == measure_id, F.col("activity_minutes"))).cast(TOTAL)
        return (measure_rows(self.work, activities=False).groupBy(F.col("activity_prov_id").alias("prov_id"),
                             week_start_sunday(F.col("activity_date")).alias("week_start"))
                .agg(total(SCHEDULED_ID).alias("scheduled"), total(ACTIVE_ID).alias("active"),
                     total(AFTER_HOURS_ID).alias("after_hours")))

    def pilot_users(self) -> DataFrame:
        """Roster providers with a pilot flag (any week with ambient use)."""
        used = (adoption.ambient_utilization(self.tables.encounters, self.tables.ambient_sessions,
                                             self.tables.providers)
                .select(F.col("visit_prov_id").alias("_user")).distinct())
        return (self.roster.select("prov_id", "specialty", "prov_type")
                .join(used, F.col("prov_id") == F.col("_user"), "left")
                .withColumn("pilot_user", F.col("_user").isNotNull()).drop("_user"))

    def dense_weeks(self, frame: DataFrame) -> DataFrame:
        """Every roster provider × every Sunday week of the year, with
        ``minutes`` from ``frame`` (0 when absent) and week index ``x``."""
        weeks = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(w).alias("week_start"))
                          for i, w in enumerate(self.weeks)])
        grid = self.pilot_users().select("prov_id", "pilot_user", F.explode(weeks).alias("_w")).select(
            "prov_id", "pilot_user", "_w.x", "_w.week_start")
        return (grid.join(frame, ["prov_id", "week_start"], "left")
                .withColumn("minutes", F.coalesce(F.col("minutes"), F.lit(0.0))))


def run_pilot_before_after_ehr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean weekly ambulatory EHR minutes before and after the pilot start, per roster provider."""
    pilot = PilotYear(spark, source_dir)
    weekly = pilot.weekly_measure(ACTIVE_ID, "AMB")
    before = F.col("week_start") < F.lit(PILOT_FIRST_WEEK)
    stats = weekly.groupBy("prov_id").agg(
        F.count(F.when(before, 1)).alias("before_weeks"),
        F.avg(F.when(before, F.col("minutes"))).alias("before_mean"),
        F.count(F.when(~before, 1)).alias("after_weeks"),
        F.avg(F.when(~before, F.col("minutes"))).alias("after_mean"))
    return (pilot.pilot_users().join(stats, "prov_id", "left")
            .select("prov_id", "pilot_user",
                    F.coalesce(F.col("before_weeks"), F.lit(0)).cast("bigint").alias("before_weeks"),
                    "before_mean",
                    F.coalesce(F.col("after_weeks"), F.lit(0)).cast("bigint").alias("after_weeks"),
                    "after_mean"))


def users_after_hours_weekly(pilot: PilotYear) -> DataFrame:
    dense = pilot.dense_weeks(pilot.weekly_measure(AFTER_HOURS_ID))
    return (dense.groupBy("week_start", "pilot_user")
            .agg(F.count(F.lit(1)).alias("providers"), F.sum("minutes").alias("_minutes"))
            .select("week_start", "pilot_user", "providers",
                    (F.col("_minutes") / F.col("providers")).alias("mean_after_hours")))


def run_pilot_users_after_hours_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean weekly after-hours minutes of pilot users and of other roster providers, for every week of the year."""
    return users_after_hours_weekly(PilotYear(spark, source_dir))


def run_pilot_difference_in_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference-in-differences of weekly after-hours minutes, one row."""
    weekly = users_after_hours_weekly(PilotYear(spark, source_dir))
    before = F.col("week_start") < F.lit(PILOT_FIRST_WEEK)

    def mean_of(users: bool, in_before: bool):
        test = (F.col("pilot_user") == F.lit(users)) & (before if in_before else ~before)
        return F.avg(F.when(test, F.col("mean_after_hours")))
    parts = weekly.agg(mean_of(True, True).alias("users_before"), mean_of(True, False).alias("users_after"),
                       mean_of(False, True).alias("others_before"), mean_of(False, False).alias("others_after"))
    return parts.withColumn("estimate", (F.col("users_after") - F.col("users_before"))
                            - (F.col("others_after") - F.col("others_before")))


def run_after_hours_trend_slope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares weekly trend of after-hours minutes per roster provider."""
    pilot = PilotYear(spark, source_dir)
    dense = pilot.dense_weeks(pilot.weekly_measure(AFTER_HOURS_ID)).withColumn("x", F.col("x").cast("double"))
    return dense.groupBy("prov_id").agg(
        F.regr_slope("minutes", "x").alias("slope"),
        F.regr_intercept("minutes", "x").alias("intercept"),
        F.avg("minutes").alias("mean_minutes"))


def run_after_hours_change_points(spark: SparkSession, source_dir: str, shortest: int = 4) -> DataFrame:
    """Periods of at least ``shortest`` weeks in which a provider's after-hours minutes stayed at one level."""
    pilot = PilotYear(spark, source_dir)
    weeks = F.sort_array(F.collect_list(F.struct("x", "week_start", "minutes")))
    series = (pilot.dense_weeks(pilot.weekly_measure(AFTER_HOURS_ID)).groupBy("prov_id").agg(weeks.alias("_weeks"))
              .withColumn("_starts", period_starts(F.col("_weeks.minutes"), shortest)))
    place = F.col("_place")
    ends = F.coalesce(F.get("_starts", place + 1), F.size("_weeks"))
    periods = (series.select("*", F.posexplode("_starts").alias("_place", "_start"))
               .withColumn("weeks", ends - F.col("_start"))
               .withColumn("mean_minutes", F.aggregate(
                   F.slice("_weeks", F.col("_start") + 1, F.col("weeks")), F.lit(0.0),
                   lambda total, week: total + week["minutes"]) / F.col("weeks")))
    before = F.lag("mean_minutes").over(Window.partitionBy("prov_id").orderBy("_place"))
    return periods.select("prov_id", F.get("_weeks", F.col("_start"))["week_start"].alias("start_week"), "weeks",
                          "mean_minutes", (F.col("mean_minutes") - before).alias("change"))


def hour_profiles(work: Workload) -> tuple[DataFrame, list[str]]:
    """Per roster provider: 72 features, mean minutes per window day of each
    of the three summary measures in each clock hour."""
    days = (work.end - work.start).days + 1
    report = measure_rows(work, activities=False)
    measures = {SCHEDULED_ID: "sched", ACTIVE_ID: "active", AFTER_HOURS_ID: "after"}
    columns = [(F.sum(F.when((F.col("activity_id") == m) & (F.col("activity_hour") == h),
                             F.col("activity_minutes"))).cast("double") / days).alias(f"{name}_{h:02d}")
               for m, name in measures.items() for h in range(24)]
    profiles = report.groupBy(F.col("activity_prov_id").alias("prov_id")).agg(*columns)
    features = [c for c in profiles.columns if c != "prov_id"]
    return (work.roster.select("prov_id").join(profiles, "prov_id", "left")
            .fillna(0.0, subset=features)), features


def run_provider_workload_clusters(spark: SparkSession, source_dir: str, as_of=REPORT_AS_OF,
                                   k: int = 4, seed: int = 7) -> DataFrame:
    """K-means workload types from each provider's 24-hour profiles.

    Profiles are standardized before clustering so every hour and measure
    weighs alike. Output: one row per roster provider with its cluster, its
    distance to the cluster centre and the profile totals that characterise it.
    """
    work = Workload.for_month(InputTables(spark, source_dir), as_of)
    profiles, features = hour_profiles(work)
    profiles = computed_once(profiles)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ]).fit(profiles)
    scored = model.transform(profiles)
    centres = model.stages[-1].clusterCenters()
    centre_of = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    point = vector_to_array("_features")
    distance = F.sqrt(F.aggregate(
        F.zip_with(point, F.element_at(centre_of, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, v: acc + v))

    def total(prefix: str):
        return sum((F.col(f"{prefix}_{h:02d}") for h in range(24)), F.lit(0.0))
    peak = F.array_position(F.array(*[F.col(f"active_{h:02d}") for h in range(24)]),
                            F.array_max(F.array(*[F.col(f"active_{h:02d}") for h in range(24)]))) - 1
    return scored.select("prov_id", F.col("cluster").cast("int").alias("cluster"),
                         distance.alias("distance"),
                         total("sched").alias("scheduled_minutes_per_day"),
                         total("active").alias("active_minutes_per_day"),
                         total("after").alias("after_hours_minutes_per_day"),
                         peak.cast("int").alias("peak_active_hour"))


def run_ambient_adoption_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that a roster provider adopts ambient documentation.

    Features: pre-pilot weekly scheduled, active and after-hours minutes
    (weeks before the pilot's first week), specialty and grouped type. The
    label is pilot use. A logistic regression is fitted on all roster
    providers; the output carries each provider's fitted probability, its
    label and the features.
    """
    pilot = PilotYear(spark, source_dir)
    before = F.col("week_start") < F.lit(PILOT_FIRST_WEEK)
    pre_weeks = [w for w in pilot.weeks if w < PILOT_FIRST_WEEK]
    n_weeks = float(max(len(pre_weeks), 1))
    pre = (pilot.weekly_measures().filter(before).groupBy("prov_id")
           .agg(*[(F.coalesce(F.sum(F.col(measure).cast("double")), F.lit(0.0)) / n_weeks).alias(name)
                  for measure, name in (("scheduled", "pre_scheduled"), ("active", "pre_active"),
                                        ("after_hours", "pre_after_hours"))]))
    data = pilot.pilot_users().join(pre, "prov_id", "left")
    numeric = ["pre_scheduled", "pre_active", "pre_after_hours"]
    data = (data.fillna(0.0, subset=numeric)
            .withColumn("label", F.col("pilot_user").cast("double"))
            .withColumn("specialty_key", F.coalesce(F.col("specialty"), F.lit("(none)")))
            .withColumn("type_key", F.coalesce(F.col("prov_type"), F.lit("(none)"))))
    data = computed_once(data)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["specialty_key", "type_key"], outputCols=["_spec_i", "_type_i"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["_spec_i", "_type_i"], outputCols=["_spec_v", "_type_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=numeric, outputCol="_num"),
        StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
        VectorAssembler(inputCols=["_num_s", "_spec_v", "_type_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1, maxIter=100),
    ])
    scored = pipeline.fit(data).transform(data)
    return scored.select("prov_id", "specialty", "prov_type", *numeric, "pilot_user",
                         vector_to_array("probability")[1].alias("adoption_probability"))
