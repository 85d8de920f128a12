"""General DataFrame operators for dimensional modelling."""
