"""Layer builders, jobs, analyses and the catalogue of runnable jobs."""
