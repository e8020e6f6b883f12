"""Models that are trained on earlier casts, stored, and applied to later ones."""
