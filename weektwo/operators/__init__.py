"""DataFrame transformations that turn raw tables into cohort scores and metrics."""
