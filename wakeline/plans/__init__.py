"""Composed jobs: the load pipeline and the reports over feeds and tables."""
