"""DataFrame-to-DataFrame building blocks of the prescribing jobs."""
