"""Feature encoders that are fitted once on training data and then applied unchanged to any data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import snap_to_zero, weighted_mean
from tillcast.operators.joins import join_lookup
from tillcast.sources.outputs import Table
from tillcast.workspace import materialize_small, create_small_dataframe

CATEGORIES = ("store_type", "assortment")

# Placeholder label for a missing attribute or an unknown store.
MISSING_LABEL = "nan"


@dataclass(frozen=True)
class CategoryCodes:
    """Ordinal encoder for categorical store attributes.

    A label's code is its index among the training labels, sorted by code point. All labels not
    seen in training share the next unused code.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, rows: DataFrame, stores: DataFrame, weight: str | None = None
    ) -> "CategoryCodes":
        """Fit on the stores in `rows`. `weight` optionally names a frequency weight column."""
        row_count = F.sum(weight) if weight else F.count("*")
        # The window processes one row per label, not per store or report.
        label_rank = F.row_number().over(
            Window.partitionBy("attribute").orderBy("label")
        )
        codes_df = (
            rows.groupBy("store_id")
            .agg(row_count.alias("row_count"))
            .join(stores, "store_id", "left")
            .unpivot("row_count", list(CATEGORIES), "attribute", "label")
            .fillna(MISSING_LABEL, "label")
            .groupBy("attribute", "label")
            .agg(F.sum("row_count").alias("row_count"))
            .select("attribute", "label", (label_rank - 1).alias("code"), "row_count")
        )
        return cls(materialize_small(codes_df))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryCodes":
        """Load the codes written by `save`."""
        return cls(Table(spark, path).read())

    def save(self, path: str) -> None:
        """Overwrite the table at `path` with these codes."""
        Table(self.table.sparkSession, path).replace(self.table)

    @cached_property
    def _fallbacks(self) -> dict[str, Row]:
        """Fallback codes for `unseen` and `missing` labels, keyed by attribute."""

        def build_fallbacks(attribute: str) -> Column:
            is_attribute = F.col("attribute") == attribute
            missing_code = F.max(
                F.when(is_attribute & (F.col("label") == MISSING_LABEL), F.col("code"))
            )
            unseen_code = F.count_if(is_attribute).cast("int")
            return F.struct(
                unseen_code.alias("unseen"),
                F.coalesce(missing_code, unseen_code).alias("missing"),
            )

        return dict(
            zip(CATEGORIES, self.table.agg(*map(build_fallbacks, CATEGORIES)).first())
        )

    def apply(self, stores: DataFrame) -> DataFrame:
        """Replace the category labels in `stores` with their codes."""
        for attribute, fallback in self._fallbacks.items():
            codes_df = self.table.filter(F.col("attribute") == attribute).select(
                F.col("label").alias(attribute), F.col("code").alias("known_code")
            )
            filled_df = stores.fillna(MISSING_LABEL, attribute)
            stores = (
                join_lookup(filled_df, codes_df, [attribute], spread_by="store_id")
                .withColumn(attribute, F.coalesce("known_code", F.lit(fallback.unseen)))
                .drop("known_code")
            )
        return stores

    def with_stores(
        self, rows: DataFrame, stores: DataFrame, spread_by: str
    ) -> DataFrame:
        """Join store attributes onto `rows`, encoding them first so `rows` is joined only once."""
        encoded_df = self.apply(stores)
        joined_df = join_lookup(
            rows, encoded_df, ["store_id"], spread_by=spread_by, sized_like=stores
        )
        return joined_df.fillna(
            {name: fallback.missing for name, fallback in self._fallbacks.items()}
        )


@dataclass(frozen=True)
class Scaling:
    """Standard scaler holding each feature's training mean and population standard deviation."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], weight: str | None = None
    ) -> "Scaling":
        """Fit all features in one pass. `weight` optionally names a frequency weight column.

        Values are shifted by a reference row before aggregation. This avoids precision loss for
        large IDs and gives constant features a standard deviation of exactly 0.
        """

        def mean(value: Column) -> Column:
            if weight is None:
                return F.avg(value)
            return weighted_mean(value, F.when(value.isNotNull(), F.col(weight)))

        columns = [*features, weight] if weight else features
        values_df = rows.select(*(F.col(name).cast("double") for name in columns))
        reference_row = values_df.fillna(0).first()
        if reference_row is None:
            return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 0.0))
        deltas = [F.col(name) - reference_row[name] for name in features]
        mean_deltas, mean_squares = values_df.agg(
            F.array(*map(mean, deltas)), F.array(*(mean(d * d) for d in deltas))
        ).first()
        means = [
            reference + delta for reference, delta in zip(reference_row, mean_deltas)
        ]
        stddevs = [
            math.sqrt(max(sq - delta**2, 0.0))
            for delta, sq in zip(mean_deltas, mean_squares)
        ]
        return cls(dict(zip(features, means)), dict(zip(features, stddevs)))

    def only(self, features: Sequence[str]) -> "Scaling":
        """Return a scaler restricted to `features`."""
        return Scaling(
            *(
                {n: stats[n] for n in features}
                for stats in (self.means, self.deviations)
            )
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Standardize the features. Features that were constant in training become 0."""
        factors = {
            name: 1 / stddev if stddev else 0.0
            for name, stddev in self.deviations.items()
        }
        scaled_cols = [
            ((F.col(n) - self.means[n]) * factors[n]).alias(n) for n in factors
        ]
        passthrough_cols = [name for name in rows.columns if name not in factors]
        # `inline` splits the generated code in two; as one method it is too long to JIT-compile.
        return (
            rows.select(*passthrough_cols, F.inline(F.array(F.struct(*scaled_cols))))
            .withColumns({name: snap_to_zero(F.col(name)) for name in factors})
            .select(rows.columns)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its `mean` and `deviation`."""
        records = [
            {"feature": name, "mean": mean, "deviation": self.deviations[name]}
            for name, mean in self.means.items()
        ]
        return create_small_dataframe(
            spark, records, "feature string, mean double, deviation double"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Scaling":
        """Restore a scaler from the output of `as_table`."""
        rows = df.collect()
        return cls(
            {r.feature: r.mean for r in rows}, {r.feature: r.deviation for r in rows}
        )
