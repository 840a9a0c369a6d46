"""End-to-end jobs. Each writes named tables under its output directory; a rerun overwrites them."""
