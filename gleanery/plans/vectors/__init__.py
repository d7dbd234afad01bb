"""Classification of high-dimensional feature vectors."""

from gleanery.plans.vectors.classification import gaussian_nb_wide

__all__ = ["gaussian_nb_wide"]
