"""DataFrame-in, DataFrame-out operators: milestones, windowed features,
totals and labels, quantiles, running totals, evaluation, reports and
models."""
