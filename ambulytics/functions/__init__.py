"""Domain-independent column expressions. None of them triggers a Spark job."""
