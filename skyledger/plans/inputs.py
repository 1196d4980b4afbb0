"""Lazily derived stage inputs over one folder of raw tables.

Each property is a DataFrame plan; nothing runs until an action.  Building
from raw rows every time keeps every job a single declarative plan that
Catalyst can prune and push filters through, from the Parquet scan to the
summary.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import DEFAULT_DELAY_THRESHOLD, check_threshold
from skyledger.operators import enrichment, summaries, validation
from skyledger.operators.sizing import DEFAULT_BROADCAST_ROW_LIMIT
from skyledger.plans.storage import materialize
from skyledger.sources import tables


class StageInputs:
    def __init__(self, spark: SparkSession, folder: str, threshold: float = DEFAULT_DELAY_THRESHOLD):
        self.spark = spark
        self.folder = folder
        self.threshold = check_threshold(threshold)

    @cached_property
    def raw_flights(self) -> DataFrame:
        return tables.flight_rows(self.spark, self.folder)

    @cached_property
    def classified_flights(self) -> DataFrame:
        return validation.classify_flights(self.raw_flights)

    @cached_property
    def accepted_flights(self) -> DataFrame:
        return validation.accepted_flights(self.raw_flights, self.classified_flights)

    @cached_property
    def raw_airports(self) -> DataFrame:
        return tables.airport_rows(self.spark, self.folder)

    @cached_property
    def classified_airports(self) -> DataFrame:
        return validation.classify_airports(self.raw_airports)

    @cached_property
    def accepted_airports(self) -> DataFrame:
        return validation.accepted_airports(self.raw_airports, self.classified_airports)

    @cached_property
    def airport_dimension(self) -> DataFrame:
        """Accepted airports keyed by IATA; fails with the codes when an accepted code repeats.

        Duplicates are never dropped, and flights are never joined to an
        empty or ambiguous list.  The check is one small aggregate over the
        airport list.
        """
        stats = self.accepted_airports.agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("IATA").alias("codes"),
                                           F.count("IATA").alias("with_code")).first()
        if not stats["rows"] == stats["codes"] == stats["with_code"]:
            repeated = validation.duplicate_iata_codes(self.accepted_airports).orderBy("iata").collect()
            raise ValueError(f"repeated accepted IATA codes: {', '.join(str(r.iata) for r in repeated)}")
        self.airport_rows = stats["rows"]
        return self.accepted_airports

    @cached_property
    def cells(self) -> DataFrame:
        """Accepted flights aggregated to (period, origin, destination, carrier, code) cells, materialised once.

        Every monthly summary table rolls up from these cells.  Writing
        them (a small aggregate) as Parquet in the cluster's checkpoint folder
        means the flights are read and classified once per job, not once per
        table.
        """
        return materialize(summaries.flight_cells(self.accepted_flights, self.threshold), "cells")

    @cached_property
    def airport_attributes(self) -> DataFrame:
        """Code, name and coordinates of the accepted airports, broadcast when within the checked size."""
        dim = summaries.airport_attributes(self.airport_dimension)
        return F.broadcast(dim) if self.airport_rows <= DEFAULT_BROADCAST_ROW_LIMIT else dim

    @cached_property
    def enriched_flights(self) -> DataFrame:
        # Join the raw accepted rows and cast afterwards: see validation.type_accepted.
        dim = self.airport_dimension
        joined = enrichment.enrich_flights(validation.accepted_raw(self.classified_flights), dim,
                                           airport_rows=self.airport_rows)
        return validation.type_accepted(joined, enrichment.ENRICHMENT_COLUMNS)
