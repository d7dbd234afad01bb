"""Predict purchases from advert views with Gaussian naive Bayes, from raw data to evaluation."""

from gleanery.plans.adverts.evaluation import (
    confusion_matrix,
    decision_surface,
    nb_cross_validation,
)
from gleanery.plans.adverts.training import (
    ad_naive_bayes_job,
    gaussian_nb_fit,
    standard_scale,
)

__all__ = [
    "ad_naive_bayes_job",
    "confusion_matrix",
    "decision_surface",
    "gaussian_nb_fit",
    "nb_cross_validation",
    "standard_scale",
]
