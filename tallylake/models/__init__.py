"""Customer behaviour models. Fitted models are stored as tables and applied with Spark queries."""
