"""End-to-end batch jobs. Each reads inputs from paths, writes its outputs and is safe to rerun."""
