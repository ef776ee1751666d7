"""Employee master jobs: change journal processing and identity resolution."""
