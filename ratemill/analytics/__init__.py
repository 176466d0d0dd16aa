"""The serving view and the reports, dashboard datasets and audits built on it."""
