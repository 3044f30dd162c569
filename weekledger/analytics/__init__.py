"""Account, job, error and usage analytics that explain the weekly review metrics."""
