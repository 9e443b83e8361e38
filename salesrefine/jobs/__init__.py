"""Batch jobs that apply the plans, then validate and publish the results. Each is safe to rerun if interrupted."""
