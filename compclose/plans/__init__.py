"""Multi-step close runs: curation runs, fact upserts, whole closes and their resumption."""
