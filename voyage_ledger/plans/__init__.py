"""End-to-end plans: the workbench that wires operators together from one
landing folder, the per-query catalog and the batch jobs."""
