"""Bronze, Silver, Gold and reporting jobs, and whole-pipeline runs."""
