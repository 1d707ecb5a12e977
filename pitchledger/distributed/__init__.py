"""Domain-agnostic utilities that keep jobs balanced and restartable at scale."""
