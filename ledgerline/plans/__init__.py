"""End-to-end jobs: loading an export, fingerprinting files, layout, refresh."""
