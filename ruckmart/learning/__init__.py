"""Ratings and fitted models. Only coefficients and a few aggregates are collected to the driver."""
