"""Feature standardization to zero mean and unit variance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.scratch import checkpoint, run_with_metrics

# A standard deviation this small relative to the mean is floating-point error from summing equal values.
ZERO_SPREAD_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores each column's mean and population standard deviation.

    MLlib's scaler divides by the sample standard deviation, so its results differ.
    """

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> tuple["Scaler", DataFrame]:
        """Fit a scaler and return it with the input, which is checkpointed because scaling reads it again."""
        metrics = {name: F.array(F.avg(name), F.stddev_pop(name)) for name in columns}
        df, moments = run_with_metrics(checkpoint, df, **metrics)
        return (
            cls(
                {
                    name: (mean or 0.0, std or 0.0)
                    for name, (mean, std) in moments.items()
                }
            ),
            df,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their z-scores."""
        return df.withColumns({name: self.z_score(name) for name in self.moments})

    def z_score(self, name: str) -> Column:
        """Return the z-score expression for a fitted column, or 0 if the column was constant."""
        mean, std = self.moments[name]
        if std <= ZERO_SPREAD_TOLERANCE * abs(mean):
            return F.lit(0.0)
        return (F.col(name) - mean) / std
