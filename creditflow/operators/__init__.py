"""DataFrame building blocks shared by batch and streaming jobs: message codecs, the
salted join, one-row-per-key selection, marts, contract checks, the warehouse merge,
sampling, synthesis and the approval model."""
