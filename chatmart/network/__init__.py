"""Graph analytics on member reactions and channel membership overlap."""
