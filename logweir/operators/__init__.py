"""DataFrame transformations, and the batch jobs that load and maintain a store."""
