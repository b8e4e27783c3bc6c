"""Jobs that orchestrate the pipeline layers: building the marts and running the whole platform."""
