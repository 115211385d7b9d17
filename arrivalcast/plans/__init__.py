"""DataFrame transformations that turn flight records into model inputs."""
