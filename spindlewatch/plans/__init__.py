"""End-to-end jobs. Each writes its tables under a single output folder and is safe to rerun."""
