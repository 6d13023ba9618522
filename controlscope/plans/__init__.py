"""Multi-step jobs: yearly reports, report runs and daily maintenance."""
