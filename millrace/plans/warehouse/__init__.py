"""Cross-job orchestration and checks across all stages."""
