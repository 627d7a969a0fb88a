"""Multi-model orchestration: the shop build, the full warehouse build, restarts and backfills."""
