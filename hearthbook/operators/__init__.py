"""DataFrame transformations and the persisted state used by the stateful ones."""
