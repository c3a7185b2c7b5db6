"""Order ingestion, inventory management, audits and sales reports for a shop, on Apache Spark."""
