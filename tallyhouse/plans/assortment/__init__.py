"""Assortment review jobs: classification, recommendations, validation and exports."""
