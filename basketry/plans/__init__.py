"""Model, quality, metric, report and history plans built from the operators."""
