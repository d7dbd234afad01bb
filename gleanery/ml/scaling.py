"""Feature standardisation.

Uses the population standard deviation, whereas MLlib's StandardScaler uses the sample one.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.ml.moments import Moments


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's training mean and standard deviation."""

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, moments: Moments) -> "Scaler":
        """Fit from training moments. A constant feature gets standard deviation 1 and scales to 0."""
        stddevs = np.where(moments.variance > 0, np.sqrt(moments.variance), 1.0)
        return cls(moments.mean.tolist(), stddevs.tolist())

    @classmethod
    def identity(cls, num_features: int) -> "Scaler":
        """Return a scaler that leaves all `num_features` features unchanged."""
        return cls([0.0] * num_features, [1.0] * num_features)

    def scale(self, features: Column) -> Column:
        """Standardise an array of raw feature values."""
        feature_stats = enumerate(zip(self.means, self.deviations))
        return F.array(
            *[(features[i] - mean) / stddev for i, (mean, stddev) in feature_stats]
        )

    def restore(self, scaled: Column) -> Column:
        """Convert an array of standardised values back to the original scale."""
        feature_stats = enumerate(zip(self.means, self.deviations))
        return F.array(
            *[scaled[i] * stddev + mean for i, (mean, stddev) in feature_stats]
        )

    def scale_moments(self, moments: Moments) -> Moments:
        """Derive the scaled moments from the raw ones, avoiding a second pass over the data."""
        stddevs = np.array(self.deviations)
        return Moments(
            moments.n,
            (moments.mean - self.means) / stddevs,
            moments.variance / stddevs**2,
        )
