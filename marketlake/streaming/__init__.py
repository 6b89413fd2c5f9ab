"""Stream jobs: the offering registry kept current as pages land."""
