"""Table-level operators: staging, cleaning, linkage, dimensions, facts,
reports, data-quality checks and fleet analytics."""
