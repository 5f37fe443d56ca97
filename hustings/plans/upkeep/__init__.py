"""The scheduled refresh pipeline, which runs the jobs for all subject areas."""
