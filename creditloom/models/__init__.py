"""Train, select, save and explain loan default models with MLlib."""
