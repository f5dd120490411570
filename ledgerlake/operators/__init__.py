"""DataFrame -> DataFrame operators: typing and flags, de-duplication, Gold reports,
quality measures, activity reports, audits, approximate answers, upserts, the
payment graph and learned scores."""
