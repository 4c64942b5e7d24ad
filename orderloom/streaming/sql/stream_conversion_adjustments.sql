-- uses: conversion_adjustments
SELECT * FROM conversion_adjustments
