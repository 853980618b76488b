"""Analytics built on the models: funnels, retention, lifecycles, identity resolution and approximate metrics."""
