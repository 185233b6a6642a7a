"""Modelling jobs on the archive: baselines, catalog bias, imputation, clustering and anomalies."""
