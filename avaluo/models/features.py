"""Model features: numeric columns followed by a binary indicator for each vocabulary term."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, unwrap_udt

from avaluo.functions.columns import match_column_names, quoted
from avaluo.operators.lookup import collect_bounded

MAX_TERMS = 2**18

# Spark's trees reject missing values. A sentinel below all real values lets a split isolate them.
TREE_MISSING_VALUE = -1e30


@dataclass(frozen=True)
class FeatureSpace:
    """The feature set, fixed at fit time. Out-of-vocabulary terms are ignored."""

    numeric: Sequence[str]
    terms_column: str | None = None
    terms: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, features: "Features", terms_col: str | None = None
    ) -> "FeatureSpace":
        """Build a feature space from columns matching ``features`` and an array column's terms."""
        if isinstance(features, FeatureSpace):
            return features
        numeric_cols = match_column_names(features, df.columns)
        if terms_col is None:
            return cls(numeric_cols)
        terms_df = df.select(explode(terms_col)).distinct()
        term_rows = collect_bounded(
            terms_df, MAX_TERMS, "indicators in a model; hash or encode them"
        )
        return cls(numeric_cols, terms_col, sorted(term for (term,) in term_rows))

    @property
    def names(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [*self.numeric, *self.terms]

    def numbers(self, fill_value: float) -> list[str]:
        """Return SQL casting each numeric feature to double, with ``fill_value`` for nulls."""
        return [
            f"coalesce(double({quoted(name)}), {fill_value}D)" for name in self.numeric
        ]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble all features into the Spark ML vector column ``_features`` for tree models."""
        numeric_exprs = self.numbers(TREE_MISSING_VALUE)
        if not self.terms:
            dense_vector = array_to_vector(F.expr(f"array({', '.join(numeric_exprs)})"))
            return df.withColumn("_features", dense_vector).withMetadata(
                "_features", {"ml_attr": {"num_attrs": len(numeric_exprs)}}
            )
        numeric_cols = {
            f"_number_{idx}": F.expr(expr) for idx, expr in enumerate(numeric_exprs)
        }
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_indicators"], outputCol="_features"
        )
        assembled_df = assembler.transform(
            self._with_indicators(df).withColumns(numeric_cols)
        )
        return assembled_df.drop(*numeric_cols, "_indicators")

    def with_hot_places(self, df: DataFrame) -> DataFrame:
        """Add ``_hot``, the vocabulary indices of each row's terms in ascending order."""
        if not self.terms:
            return df.withColumn("_hot", array().cast("array<int>"))
        indices = unwrap_udt("_indicators")["indices"]
        return self._with_indicators(df).withColumn("_hot", indices).drop("_indicators")

    def _with_indicators(self, df: DataFrame) -> DataFrame:
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(self.terms), self.terms_column, "_indicators", binary=True
        )
        return vectorizer.transform(df)


class IndicatorFeatureSpace(FeatureSpace):
    """A feature space that marks indicators as binary so that trees can split on rare terms.

    Otherwise Spark derives split candidates from a sample of about 10,000 rows and cannot split on
    terms missing from that sample.
    """

    def _with_indicators(self, df: DataFrame) -> DataFrame:
        binary_attrs = [{"idx": idx} for idx in range(len(self.terms))]
        metadata = {
            "ml_attr": {
                "attrs": {"binary": binary_attrs},
                "num_attrs": len(binary_attrs),
            }
        }
        return super()._with_indicators(df).withMetadata("_indicators", metadata)


# Column names and ``*`` patterns, or a feature space already fitted on another DataFrame.
type Features = Sequence[str] | FeatureSpace
