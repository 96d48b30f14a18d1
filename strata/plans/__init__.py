"""The retail model built from the generic operators: feeds, silver, gold,
reports, audits and load jobs."""
