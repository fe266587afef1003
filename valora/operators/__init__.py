"""DataFrame-to-DataFrame building blocks.  They never collect data and never
read the clock: run times and parameters arrive as arguments."""
