"""End-to-end batch jobs for transformation, database and warehouse loads, and daily deliveries."""
