"""eventsieve: land nested event files against a schema contract, rescue
drift, split valid from quarantined rows, count expectations and route events,
as DataFrame and Structured Streaming jobs on Apache Spark."""
