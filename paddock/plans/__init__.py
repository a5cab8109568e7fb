"""The analytics: summary datasets, dashboard views, season and record tables, checks and jobs."""
