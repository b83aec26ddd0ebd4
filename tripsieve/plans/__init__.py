"""Jobs that read and publish tables. Stages pass data to each other only through those tables."""
