"""Shared building blocks of the flight queries: load the inputs once, build facts and scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnscope.config import DEFAULT_CONFIG, ScoringConfig
from turnscope.operators.materialize import materialize
from turnscope.plans.facts import FACT_COLUMNS, build_facts
from turnscope.plans.features import all_features
from turnscope.plans.scoring import score_flights
from turnscope.schemas import DAY, USED_INPUTS
from turnscope.sources.tables import load_tables


@dataclass
class FlightInputs:
    flights: DataFrame
    bookings: DataFrame
    remarks: DataFrame
    bags: DataFrame
    _day_stats: tuple[int, int] | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FlightInputs:
        t = load_tables(spark, folder, USED_INPUTS)
        return cls(t["flights"], t["bookings"], t["remarks"], t["bags"])

    def facts(self) -> DataFrame:
        return build_facts(self.flights, self.bookings, self.remarks, self.bags)

    def day_stats(self) -> tuple[int, int]:
        """(number of days, flights on the busiest day), from one narrow pass over the day column.

        Both bound per-day tables: the first decides whether day bounds are broadcast, the second
        how finely the busiest day is split when ranking.
        """
        if self._day_stats is None:
            row = (self.flights.groupBy(DAY).count()
                   .agg(F.count(F.lit(1)).alias("days"), F.max("count").alias("busiest")).first())
            self._day_stats = (int(row["days"] or 0), int(row["busiest"] or 0))
        return self._day_stats

    def features(self, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
        return all_features(self.facts(), cfg)

    def scored(self, profile: str = "base", cfg: ScoringConfig = DEFAULT_CONFIG,
               keep_inputs: bool = False, columns: Sequence[str] = ()) -> DataFrame:
        """Fact rows (with features for profiles that need them) scored, ranked and classed.

        The rows are written once, as day bounds, scores and ranks each read them; ``columns`` limits what is written."""
        rows = self.facts() if profile == "base" else self.features(cfg)
        days, busiest = self.day_stats()
        return score_flights(materialize(rows.select(*columns) if columns else rows), profile, cfg, day_count=days,
                             busiest_day=busiest, keep_inputs=keep_inputs)

    def classed_by(self, profiles: Sequence[str], cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
        """Feature rows with the class that each weight profile gives them, in ``class_<profile>``."""
        df = materialize(self.features(cfg))
        days, busiest = self.day_stats()
        for profile in profiles:
            kept = df.columns
            scored = score_flights(df, profile, cfg, day_count=days, busiest_day=busiest)
            df = materialize(scored.select(*kept, F.col("difficulty_classification").alias(f"class_{profile}")))
        return df

    def scored_facts(self, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
        """The published fact columns with the base-profile score and class of the same row."""
        scored = self.scored("base", cfg, columns=FACT_COLUMNS)
        return scored.select(*FACT_COLUMNS, "difficulty_score", "difficulty_classification")


# Numeric columns of the scored fact view, in column order; booleans and text are left out.
FACT_NUMERIC = [
    "passenger_count", "ssr_count", "transfer_count", "origin_count", "total_bags", "load_pct",
    "transfer_to_checked_ratio", "ground_pressure", "delay_minutes", "late_departure", "ssr_per_pax",
]
TARGET = "difficulty_score"
