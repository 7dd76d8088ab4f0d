"""Invariants that hold on any tables."""

from pyspark.sql import functions as F

from ridelake.plans import reports
from ridelake.plans.trips import current_trips


def test_report_counts_add_up_to_the_normalised_table(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        trips = current_trips(spark, folder)
        total = trips.count()
        assert reports.market_share_of(trips).agg(F.sum("trips")).first()[0] == total
        assert reports.popular_locations_of(trips).agg(F.sum("trips")).first()[0] == total
        assert reports.eta_training_of(trips).count() == trips.where(
            "request_datetime IS NOT NULL AND on_scene_datetime IS NOT NULL"
        ).count()


def test_dense_ranks_have_no_gaps(spark, tables_dir):
    ranked = reports.popular_locations_of(current_trips(spark, tables_dir))
    per_month = ranked.groupBy("year_month").agg(
        F.max("zone_rank").alias("top"), F.countDistinct("trips").alias("levels"), F.min("zone_rank").alias("first")
    )
    assert per_month.where((F.col("top") != F.col("levels")) | (F.col("first") != 1)).count() == 0


def test_previous_month_values_come_from_exactly_one_month_before(spark, tables_dir):
    moved = reports.popular_locations_of(current_trips(spark, tables_dir))
    prev = moved.select(
        F.col("year_month").alias("pm"), F.col("pickup_zone").alias("z"), F.col("share").alias("ps"), F.col("zone_rank").alias("pr")
    )
    joined = moved.where(F.col("prev_month_rank").isNotNull()).join(
        prev,
        (F.col("z") == F.col("pickup_zone"))
        & (F.date_format(F.add_months(F.to_date(F.col("year_month"), "yyyyMM"), -1), "yyyyMM") == F.col("pm")),
        "left",
    )
    assert joined.where((F.col("ps") != F.col("prev_month_share")) | (F.col("pr") != F.col("prev_month_rank")) | F.col("pr").isNull()).count() == 0
