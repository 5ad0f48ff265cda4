"""Multi-step jobs that export, load, verify and repair tables."""
