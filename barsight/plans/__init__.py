"""Multi-output batch jobs: the daily refresh, the notebook refresh and the incremental refresh."""
