"""Models for missing value imputation, entity resolution and recommendations."""
