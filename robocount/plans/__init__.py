"""Jobs and reports, each a function of a Spark session and its inputs."""
