"""Where rows go: lake tables written so that reruns are safe."""
