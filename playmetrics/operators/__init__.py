"""DataFrame-to-DataFrame operators: normalisation, de-duplication, user counts,
retention, audits and time-column jobs."""
