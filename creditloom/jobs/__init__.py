"""Multi-step batch jobs, each of which writes its results to a given output directory."""
