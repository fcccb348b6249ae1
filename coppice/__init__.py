"""Model training, batch scoring, run events and result audits on Apache Spark."""
