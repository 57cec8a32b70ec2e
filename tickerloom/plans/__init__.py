"""End-to-end batch jobs. Each validates before writing and is safe to rerun after an interruption."""
