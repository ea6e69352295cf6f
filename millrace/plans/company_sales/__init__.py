"""Company sales pipeline: flatten staged reports keyed by company, region and product."""
