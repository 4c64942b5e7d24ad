-- uses: conversion_adjustments
SELECT * FROM adjustment_log UNION ALL SELECT * FROM conversion_adjustments
